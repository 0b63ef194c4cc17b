-- Every day of the warehouse's period.
select strftime(jour, '%Y%m%d')::int as id_date, jour::date as jour, year(jour)::int as annee,
    quarter(jour)::int as trimestre, month(jour)::int as mois, monthname(jour) as libelle_mois,
    isodow(jour) >= 6 as est_weekend,
    year(jour) >= 2022
        and strftime(jour, '%m-%d') in ('01-01', '01-11', '05-01', '07-30', '08-14', '11-06', '11-18') as est_ferie,
    jour between '2022-04-02' and '2022-05-01' or jour between '2023-03-22' and '2023-04-20'
        or jour between '2024-03-10' and '2024-04-09' or jour between '2025-03-01' and '2025-03-29' as periode_ramadan
from generate_series(date '2020-01-01', date '2025-12-31', interval 1 day) days(jour)
