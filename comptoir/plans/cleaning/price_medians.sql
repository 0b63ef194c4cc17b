-- For each product, the median price in cents of its sub-category and of its category.
select *,
    if(sous_categorie is null, null, median((prix_catalogue * 100)::bigint) over (partition by sous_categorie))
        as par_sous_categorie,
    if(categorie is null, null, median((prix_catalogue * 100)::bigint) over (partition by categorie)) as par_categorie
from standard_products
