select s.id_vente, s.id_produit, v.id_produit_sk as id_produit_valide, v.categorie,
    coalesce(v.id_produit_sk <> s.id_produit, false) as a_corriger
from labelled_sales s
left join dwh_products v on v.id_produit_nk = s.id_produit_nk and s.jour between v.date_debut and v.date_fin
qualify row_number() over (partition by s.id_vente order by v.date_debut desc, v.id_produit_sk desc) = 1
