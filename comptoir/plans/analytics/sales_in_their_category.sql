-- Each delivered sale once, under the category that its product had on its day.
select distinct id_vente, annee, id_produit_nk, v.categorie, montant_ttc
from labelled_sales join scd2_point_in_time v using (id_vente)
where id_statut = 1 and montant_ttc is not null and id_produit_valide is not null
