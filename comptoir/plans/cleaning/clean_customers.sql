with kept as (
    select *, floor((date '2026-01-01' - naissance) / 365) as annees, if(annees between 16 and 100, annees, null) as ans
    from customer_accounts
    where num_ligne = retenue
)
select num_ligne, id_client, nom, prenom,
    if(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), email, null) as email,
    if(ans is null, null, naissance) as date_naissance,
    case
        when lower(trim(sexe, $white_space)) in ('m', '1', 'h', 'homme', 'male') then 'm'
        when lower(trim(sexe, $white_space)) in ('f', '0', 'femme', 'female') then 'f'
        else 'inconnu'
    end as sexe,
    ville, telephone, inscription as date_inscription, canal_acquisition, ans::int as age,
    case
        when ans is null then 'inconnu' when ans <= 18 then '<18' when ans <= 25 then '18-24'
        when ans <= 35 then '25-34' when ans <= 45 then '35-44' when ans <= 55 then '45-54'
        when ans <= 65 then '55-64' else '65+'
    end as tranche_age
from kept
