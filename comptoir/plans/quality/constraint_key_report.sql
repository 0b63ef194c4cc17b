with keys(table_name, colonne, contrainte, valeur, offends) as (
    select 'dwh_facts', 'id_vente', 'primary_key', id_vente, count(*) over (partition by id_vente) > 1 from dwh_facts
    union all
    select 'dwh_products', 'id_produit_sk', 'primary_key', id_produit_sk, count(*) over (partition by id_produit_sk) > 1
    from dwh_products
    union all
    select 'dwh_customers', 'id_client_sk', 'primary_key', id_client_sk, count(*) over (partition by id_client_sk) > 1
    from dwh_customers
    union all
    select 'dwh_drivers', 'id_livreur', 'primary_key', id_livreur, count(*) over (partition by id_livreur) > 1
    from dwh_drivers
    union all select 'dwh_facts', 'id_date', 'foreign_key', id_date, jour is null from labelled_sales
    union all select 'dwh_facts', 'id_produit', 'foreign_key', id_produit, id_produit_sk is null from labelled_sales
    union all select 'dwh_facts', 'id_client', 'foreign_key', id_client, id_client_sk is null from labelled_sales
    union all select 'dwh_facts', 'id_region', 'foreign_key', id_region, id_ville is null from labelled_sales
    union all select 'dwh_facts', 'id_livreur', 'foreign_key', id_livreur, id_livreur_sk is null from labelled_sales
    union all select 'dwh_facts', 'id_statut', 'foreign_key', id_statut, id_statut not between 1 and 5 from dwh_facts
)
select table_name, colonne, contrainte, count(distinct valeur) filter (offends) as nb_valeurs,
    count(valeur) filter (offends) as nb_lignes, min(valeur) filter (offends) as plus_petite
from keys
group by all
