with sales as (select * from labelled_sales where id_statut = 1 and jour is not null)
select d.annee, case when d.est_ferie then 'ferie' when d.est_weekend then 'weekend' else 'ouvre' end as type_jour,
    count(distinct d.jour)::int as nb_jours, count(id_vente) as nb_ventes,
    coalesce(sum(montant_ttc), 0)::decimal(28, 2) as ca_ttc, ca_ttc::double / nb_jours as ca_par_jour
from calendar_days d left join sales using (id_date)
where d.annee in (select annee from sales)
group by d.annee, type_jour
