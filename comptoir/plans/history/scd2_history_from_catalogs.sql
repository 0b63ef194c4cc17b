with records as (
    select * from extract_products_json where id_produit is not null and date_export is not null
    qualify row_number() over (partition by id_produit, date_export order by id_fichier desc, rang desc) = 1
),
titles as (
    select texte, coalesce(list_aggregate([
        upper(word[1]) || lower(word[2:]) for word in regexp_extract_all(trim(texte, $white_space), '\pL+|\PL+')
    ], 'string_agg', ''), '') as titre
    from (select categorie as texte from records union select sous_categorie from records)
),
states as (
    select id_produit, date_export, {
        'categorie': category.titre, 'sous_categorie': sub_category.titre, 'prix_catalogue': prix_catalogue,
        'actif': actif
    } as etat
    from records
    left join titles category on category.texte = categorie
    left join titles sub_category on sub_category.texte = sous_categorie
),
changes as (
    select * from states qualify etat is distinct from lag(etat) over (partition by id_produit order by date_export)
)
select id_produit, (row_number() over by_day)::int as version, etat.*, date_export as date_debut,
    coalesce(lead(date_export) over by_day - 1, date '2099-12-31') as date_fin
from changes
window by_day as (partition by id_produit order by date_export)
