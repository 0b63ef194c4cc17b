with products as (select id_produit_nk, max(id_produit_sk) as cle from dim_product group by all),
customers as (select id_client_nk, max(id_client_sk) as cle from dim_customer group by all),
regions as (select ville, max(id_region) as cle from dim_region group by all)
select row_number() over (order by arrivee) as id_vente, d.id_date, p.cle as id_produit,
    coalesce(c.cle, 0) as id_client,
    coalesce(r.cle, (select cle from regions where ville = 'Non renseignée'), 1) as id_region, l.id_livreur,
    floor(quantite)::int as quantite_vendue, montant_ht, montant_ttc, 0::decimal(8, 2) as cout_livraison,
    if(date_livraison < date_commande, 0, date_livraison - date_commande)::int as delai_livraison_jours,
    0::decimal(5, 2) as remise_pct, timestamp '2026-01-01' as date_chargement,
    coalesce(list_position(['livré', 'annulé', 'retourné', 'en_cours'], statut), 5) as id_statut
from clean_orders o
join calendar_days d on d.jour = o.date_commande
join products p on p.id_produit_nk = o.id_produit
left join customers c on c.id_client_nk = o.id_client
left join regions r on r.ville = o.ville_livraison
left join dim_driver l on l.id_livreur_nk = o.id_livreur
