with served as (select id_livreur as id_livreur_nk, ville_livraison, count(*) as nb from clean_orders group by all),
zones as (
    select id_livreur_nk, first(ville_livraison order by nb desc, ville_livraison) as ville from served group by all
)
select row_number() over (order by id_livreur_nk) as id_livreur, id_livreur_nk,
    'Livreur ' || if(id_livreur_nk = '-1', 'Inconnu', id_livreur_nk) as nom_livreur,
    if(id_livreur_nk = '-1', 'Inconnu',
        ['Moto', 'Voiture', 'Camionnette', 'Vélo'][('0x' || md5(id_livreur_nk)[:7])::int % 4 + 1]) as type_transport,
    if(id_livreur_nk = '-1', 'Inconnue', ville) as zone_couverture
from zones
