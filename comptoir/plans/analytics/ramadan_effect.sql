with days as (
    select annee, count(*) filter (periode_ramadan)::int as jours_ramadan,
        count(*) filter (not periode_ramadan)::int as jours_autres
    from calendar_days
    group by all
)
select annee, categorie, jours_ramadan, jours_autres,
    sum(if(periode_ramadan, montant_ttc, 0))::double / nullif(jours_ramadan, 0) as ca_jour_ramadan,
    sum(if(periode_ramadan, 0, montant_ttc))::double / nullif(jours_autres, 0) as ca_jour_autres,
    ca_jour_ramadan / nullif(ca_jour_autres, 0) as indice
from labelled_sales join days using (annee)
where id_statut = 1 and montant_ttc is not null and id_produit_sk is not null
group by annee, categorie, jours_ramadan, jours_autres
