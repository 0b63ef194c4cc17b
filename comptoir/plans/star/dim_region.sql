select row_number() over (order by num_ligne) as id_region, nom_ville_standard as ville,
    nullif(province, '') as province, nullif(region_admin, '') as region_admin, nullif(zone_geo, '') as zone_geo,
    'Maroc' as pays
from src_cities
