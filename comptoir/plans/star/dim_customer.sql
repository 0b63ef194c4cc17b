select row_number() over (order by date_inscription nulls last, c.num_ligne) as id_client_sk,
    c.id_client as id_client_nk,
    coalesce(list_aggregate([
        upper(word[1]) || lower(word[2:])
        for word in regexp_extract_all(trim(prenom || ' ' || nom, $white_space), '\pL+|\PL+')
    ], 'string_agg', ''), '') as nom_complet,
    tranche_age, sexe, coalesce(spelling.ville, 'Non renseignée') as ville,
    coalesce(r.region_admin, 'Non renseignée') as region_admin, segment_client, canal_acquisition,
    date '2026-01-01' as date_debut, date '2099-12-31' as date_fin, true as est_actif
from clean_customers c
join customer_segments s on s.num_ligne = c.num_ligne
left join city_spellings spelling on portee = 'clients' and saisie = lower(trim(c.ville, $white_space))
left join dim_region r on r.ville = coalesce(spelling.ville, 'Non renseignée')
union all
select 0, 'UNKNOWN', 'Client Inconnu', 'inconnu', null, 'Non renseignée', 'Non renseignée', 'Bronze', null,
    date '2020-01-01', date '2099-12-31', true
