with typed as (
    select 'commandes' as portee, lower(trim(coalesce(ville_livraison, ''), $white_space)) as saisie from src_orders
    union all
    select 'clients', lower(trim(coalesce(ville, ''), $white_space)) from src_customers
)
select portee, saisie, coalesce(ville, 'Non renseignée') as ville, count(*) as nb_lignes
from typed left join city_spellings using (portee, saisie)
group by all
