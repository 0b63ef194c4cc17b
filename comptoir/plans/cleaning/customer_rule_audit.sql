unpivot (
    select (select count(*) from src_customers) as lignes_lues,
        (select count(*) from customer_accounts where num_ligne <> retenue) as doublons_email,
        count(*) as lignes_gardees,
        count(*) filter (sexe = 'inconnu') as sexe_inconnu,
        count(*) filter (age is null) as age_invalide,
        count(*) filter (email is null) as email_invalide,
        count(*) filter (segment_client = 'Gold') as gold,
        count(*) filter (segment_client = 'Silver') as silver,
        count(*) filter (segment_client = 'Bronze') as bronze
    from clean_customers join customer_segments using (num_ligne)
) on columns(*) into name mesure value valeur
