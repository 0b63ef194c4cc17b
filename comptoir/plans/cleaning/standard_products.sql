-- Products with standard values, before missing prices are filled.
with titles as (
    select texte, coalesce(list_aggregate([
        upper(word[1]) || lower(word[2:]) for word in regexp_extract_all(trim(texte, $white_space), '\pL+|\PL+')
    ], 'string_agg', ''), '') as titre
    from (select categorie as texte from src_products union select sous_categorie from src_products)
)
select p.* replace (
    category.titre as categorie,
    sub_category.titre as sous_categorie,
    try_cast(prix_catalogue::varchar as decimal(10, 2)) as prix_catalogue,
    try_cast(regexp_extract(trim(date_creation, $white_space), '^\d{4}-\d\d-\d\d$') as date) as date_creation,
    coalesce(lower(trim(actif, $white_space)) = 'true', false) as actif
)
from src_products p
left join titles category on category.texte = p.categorie
left join titles sub_category on sub_category.texte = p.sous_categorie
