with tests(table_name, violated) as (
    select 'dwh_facts', map {
        'id_date not_null': id_date is null,
        'id_produit not_null': id_produit is null,
        'id_client not_null': id_client is null,
        'id_region not_null': id_region is null,
        'quantite_vendue not_null': quantite_vendue is null,
        'montant_ht not_null': montant_ht is null,
        'montant_ttc not_null': montant_ttc is null,
        'quantite_vendue check': quantite_vendue <= 0
    } from dwh_facts
    union all
    select 'dwh_products', map {
        'id_produit_nk not_null': id_produit_nk is null,
        'nom_produit not_null': nom_produit is null,
        'date_debut not_null': date_debut is null,
        'date_fin not_null': date_fin is null,
        'est_actif not_null': est_actif is null,
        'nom_produit length': length(nom_produit) > 200
    } from dwh_products
    union all
    select 'dwh_customers', map {
        'id_client_nk not_null': id_client_nk is null,
        'date_debut not_null': date_debut is null,
        'date_fin not_null': date_fin is null,
        'est_actif not_null': est_actif is null,
        'segment_client check': segment_client not in ('Gold', 'Silver', 'Bronze'),
        'nom_complet length': length(nom_complet) > 200,
        'sexe length': length(sexe) > 1
    } from dwh_customers
    union all
    select 'dwh_drivers', map {'nom_livreur length': length(nom_livreur) > 100} from dwh_drivers
)
select table_name, split_part(test.key, ' ', 1) as colonne, split_part(test.key, ' ', 2) as contrainte,
    count(*) filter (test.value) as nb_violations, count(*) as nb_lignes
from (select table_name, unnest(map_entries(violated)) as test from tests)
group by all
