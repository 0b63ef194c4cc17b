with documents as (
    select id_fichier, date_export, json_extract(if(json_valid(contenu), contenu, null), '$.produits[*]') as items
    from catalog_files
),
items as (select id_fichier, date_export, unnest(items) as item, generate_subscripts(items, 1) as rang from documents)
select id_fichier, date_export, rang::int as rang, item ->> 'id_produit' as id_produit, item ->> 'nom' as nom,
    item ->> 'categorie' as categorie, item ->> 'sous_categorie' as sous_categorie, item ->> 'marque' as marque,
    item ->> 'fournisseur' as fournisseur,
    case
        when json_type(item, 'prix_catalogue') in ('BIGINT', 'UBIGINT', 'DOUBLE')
            or regexp_full_match(item ->> 'prix_catalogue', '-?\d+(\.\d+)?')
        then try_cast(item ->> 'prix_catalogue' as decimal(10, 2))
    end as prix_catalogue,
    item ->> 'origine_pays' as origine_pays, item ->> 'date_creation' as date_creation,
    coalesce(lower(trim(item ->> 'actif', $white_space)) = 'true', false) as actif
from items
where json_type(item) = 'OBJECT'
