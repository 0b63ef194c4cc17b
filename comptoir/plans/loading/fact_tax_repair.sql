with judged as (
    select annee, montant_ttc, if(
        abs(montant_ttc - montant_ht * 1.20) > 0.02, try_cast(round(montant_ht * 1.20, 2) as decimal(12, 2)), null
    ) as corrige
    from labelled_sales
)
select annee, count(*) as nb_lignes, count(corrige) as nb_corrigees, sum(montant_ttc)::decimal(28, 2) as ttc_avant,
    sum(coalesce(corrige, montant_ttc))::decimal(28, 2) as ttc_apres
from judged
group by all
