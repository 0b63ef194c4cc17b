-- The order rules, with the records of the order files in place of the order feed.
with order_rows as (
    select {'id_fichier': id_fichier, 'rang': rang} as arrivee, * exclude (id_fichier, rang) from extract_orders_csv
),
typed_order_rows as ($typed_order_rows),
valid_orders as ($valid_orders)
select arrivee.id_fichier, arrivee.rang,
    o.* exclude (arrivee) replace (coalesce(c.ville, 'Non renseignée') as ville_livraison)
from valid_orders o
left join city_spellings c on c.portee = 'commandes' and c.saisie = lower(trim(o.ville_livraison, $white_space))
