select annee, trimestre, categorie, nom_produit, marque, ca_total, rang_dans_categorie,
    ca_total::double / nullif(sum(ca_total) over (partition by annee, trimestre, categorie), 0) as part_categorie
from mart_top_products
qualify rang_dans_categorie <= 10 and ca_total is not null
