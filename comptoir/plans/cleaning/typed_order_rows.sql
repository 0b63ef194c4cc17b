-- Every raw order row with its cells read, and the first rule that it fails.
with days as (
    select texte, try_strptime(trim(texte, $white_space), [
        '%Y-%m-%d', '%m/%d/%Y', '%b %d %Y', '%d/%m/%Y', '%Y%m%d', '%B %d, %Y', '%d %b %Y', '%Y-%m-%d %H:%M:%S'
    ])::date as jour
    from (select date_commande as texte from order_rows union select date_livraison from order_rows)
    where regexp_full_match(
        trim(texte, $white_space),
        '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}|\d{8}|[A-Za-z]+ \d\d?,? \d{4}|\d\d? [A-Za-z]{3} \d{4}'
    )
)
select r.*, ordered.jour as jour_commande, delivered.jour as jour_livraison,
    try_cast(regexp_extract(trim(quantite, $white_space), '^[+-]?\d{1,7}(\.\d{1,4})?$') as decimal(12, 4)) as unites,
    try_cast(regexp_extract(trim(prix_unitaire, $white_space), '^[+-]?\d{1,7}(\.\d{1,4})?$') as decimal(12, 4)) as prix,
    case
        when trim(statut, $white_space) in ('livré', 'livre', 'LIVRE', 'DONE') then 'livré'
        when trim(statut, $white_space) in ('annulé', 'annule', 'KO') then 'annulé'
        when trim(statut, $white_space) in ('en_cours', 'OK') then 'en_cours'
        when trim(statut, $white_space) in ('retourné', 'retourne') then 'retourné'
        else 'inconnu'
    end as etat,
    case
        when jour_commande is null then 'date'
        when coalesce(unites, 0) <= 0 then 'quantite'
        when coalesce(prix, 0) <= 0 then 'prix'
    end as faute,
    max(arrivee) over (partition by id_commande) as derniere_arrivee
from order_rows r
left join days ordered on ordered.texte = r.date_commande
left join days delivered on delivered.texte = r.date_livraison
