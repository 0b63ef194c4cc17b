with linked as (
    select o.*, d.id_date,
        (select max(id_produit_sk) from dwh_products
            where id_produit_nk = o.id_produit and o.date_commande between date_debut and date_fin) as produit,
        (select max(id_client_sk) from dwh_customers
            where id_client_nk = o.id_client and o.date_commande between date_debut and date_fin) as client,
        (select max(num_ligne) from src_cities where nom_ville_standard = o.ville_livraison) as ville,
        (select max(l.id_livreur) from dwh_drivers l where id_livreur_nk = o.id_livreur) as livreur
    from clean_orders o join calendar_days d on d.jour = o.date_commande
)
select id_commande,
    (select coalesce(max(id_vente), 0) from dwh_facts) + row_number() over (order by arrivee) as id_vente,
    id_date, produit as id_produit,
    coalesce(client, (select max(id_client_sk) from dwh_customers where id_client_nk = 'UNKNOWN')) as id_client,
    coalesce(ville, (select min(num_ligne) from src_cities)) as id_region, livreur as id_livreur,
    floor(quantite)::int as quantite_vendue, montant_ht, montant_ttc, 0::decimal(8, 2) as cout_livraison,
    if(date_livraison < date_commande, 0, date_livraison - date_commande)::int as delai_livraison_jours,
    0::decimal(5, 2) as remise_pct, timestamp '2026-01-01' as date_chargement,
    coalesce(list_position(['livré', 'annulé', 'retourné', 'en_cours'], statut), 5) as id_statut
from linked
where produit is not null
