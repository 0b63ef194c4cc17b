-- Every raw customer row with '' for null, its dates read, and the row kept for its e-mail.
with filled as (select num_ligne, coalesce(columns(* exclude (num_ligne)), '') from src_customers),
typed as (
    select *, lower(trim(email, $white_space)) as cle_email,
        try_cast(regexp_extract(trim(date_naissance, $white_space), '^\d{4}-\d\d-\d\d$') as date) as naissance,
        try_cast(regexp_extract(trim(date_inscription, $white_space), '^\d{4}-\d\d-\d\d$') as date) as inscription
    from filled
)
select *,
    first(num_ligne) over (partition by cle_email order by inscription desc nulls first, num_ligne desc) as retenue
from typed
