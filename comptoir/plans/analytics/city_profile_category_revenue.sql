with slices as (
    select ville, segment_client, tranche_age, sexe, categorie, count(*) as nb_ventes,
        sum(montant_ttc)::decimal(28, 2) as ca_ttc
    from labelled_sales
    where id_statut = 1 and montant_ttc is not null
        and id_ville is not null and id_client_sk is not null and id_produit_sk is not null
    group by all
)
select *, ca_ttc::double / nullif(sum(ca_ttc) over (partition by ville), 0) as part_ville from slices
