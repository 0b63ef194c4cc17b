with yearly as (
    select annee, categorie, sum(montant_ttc)::decimal(28, 2) as ca_ttc from sales_in_their_category group by all
)
select this.*, previous.ca_ttc as ca_precedent,
    100 * (this.ca_ttc - previous.ca_ttc)::double / nullif(previous.ca_ttc, 0) as evolution_pct
from yearly this
left join yearly previous on previous.annee = this.annee - 1 and previous.categorie is not distinct from this.categorie
