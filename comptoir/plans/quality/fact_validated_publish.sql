with judged as (
    select id_vente, concat_ws(',',
        if(jour is null, 'id_date', null),
        if(id_produit_sk is null, 'id_produit', null),
        if(id_client_sk is null, 'id_client', null),
        if(id_ville is null, 'id_region', null),
        if(id_livreur is not null and id_livreur_sk is null, 'id_livreur', null),
        if(quantite_vendue > 0, null, 'quantite_vendue'),
        if(montant_ht is null, 'montant_ht', null),
        if(montant_ttc is null, 'montant_ttc', null),
        if(id_statut not between 1 and 5, 'id_statut', null)
    ) as fautes
    from labelled_sales
)
select id_vente, if(fautes = '', 'publie', 'quarantaine') as destination, fautes, count(*) as nb_copies
from judged
group by all
