with judged as (
    select year(date_commande)::int as annee, month(date_commande)::int as mois, montant_ttc, id_livreur,
        case
            when annee not between 2020 and 2025 then 'hors_calendrier'
            when id_produit in (select id_produit from src_products) then 'chargee'
            else 'produit_inconnu'
        end as resultat,
        id_client in (select id_client from clean_customers) as client_connu,
        ville_livraison in (select nom_ville_standard from src_cities) as ville_connue
    from clean_orders
)
select annee, mois, resultat, count(*) as nb_commandes, sum(montant_ttc)::decimal(28, 2) as total_ttc,
    count(*) filter (not client_connu) as nb_client_inconnu, count(*) filter (not ville_connue) as nb_ville_inconnue,
    count(*) filter (id_livreur = '-1') as nb_livreur_inconnu
from judged
group by all
