with recursive contacts as (
    select num_ligne, cle_email as contact from customer_accounts
    where regexp_full_match(cle_email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
    union all
    select num_ligne, regexp_replace(telephone, '\D', '', 'g') as digits from src_customers
    where length(digits) >= 9 and replace(digits, digits[1], '') <> ''
),
links as (select a.num_ligne as one, b.num_ligne as other from contacts a join contacts b using (contact)),
reached(start, num_ligne) as (
    select num_ligne, num_ligne from src_customers anti join links on one = num_ligne and other < one
    union
    select start, other from reached join links on one = num_ligne
),
grouped as (select num_ligne, min(start) as groupe from reached group by all)
select num_ligne, id_client, groupe, count(*) over (partition by groupe) as taille
from src_customers join grouped using (num_ligne)
