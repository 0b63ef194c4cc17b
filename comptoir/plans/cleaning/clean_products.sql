select * exclude (par_sous_categorie, par_categorie) replace (
    coalesce(prix_catalogue, round(coalesce(par_sous_categorie, par_categorie))::bigint * 0.01)::decimal(10, 2)
        as prix_catalogue
)
from price_medians
