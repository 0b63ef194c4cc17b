with sales as (
    select distinct id_vente, id_livreur, nom_livreur, jour, delai_livraison_jours as delai
    from labelled_sales
    where id_statut in (1, 3) and delai is not null and jour is not null and id_livreur_sk is not null
),
windows as (select *, date_trunc('week', jour)::date - unnest([0, 7, 14, 21]) as debut from sales)
select id_livreur, debut, nom_livreur, count(*) as nb_livraisons, count(*) filter (delai > 3) as nb_retards
from windows
group by all
having nb_livraisons >= 5 and 2 * nb_retards > nb_livraisons
