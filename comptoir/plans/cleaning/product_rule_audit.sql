unpivot (
    select count(*) as lignes_lues,
        count(distinct written.categorie) as categorie_avant,
        count(distinct written.sous_categorie) as sous_categorie_avant,
        count(distinct p.categorie) as categorie_apres,
        count(distinct p.sous_categorie) as sous_categorie_apres,
        count(*) filter (not p.actif) as inactifs,
        count(*) filter (p.prix_catalogue is null) as prix_manquants,
        count(par_sous_categorie) filter (p.prix_catalogue is null) as prix_par_sous_categorie,
        count(par_categorie) filter (p.prix_catalogue is null and par_sous_categorie is null) as prix_par_categorie,
        count(*) filter (coalesce(p.prix_catalogue, par_sous_categorie, par_categorie) is null) as prix_restes_nuls
    from price_medians p join src_products written using (num_ligne)
) on columns(*) into name mesure value valeur
