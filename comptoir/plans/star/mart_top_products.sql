with sold as (
    select annee, trimestre, nom_produit, categorie, marque, sum(quantite_vendue)::bigint as qte_totale,
        sum(montant_ttc)::decimal(28, 2) as ca_total
    from labelled_sales
    where id_statut = 1 and jour is not null and id_produit_sk is not null
    group by all
)
select *,
    rank() over (partition by annee, trimestre, categorie order by ca_total desc nulls last) as rang_dans_categorie
from sold
