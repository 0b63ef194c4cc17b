with orphaned as (
    select id_client, count(*) as nb, sum(montant_ttc) as ttc
    from valid_orders anti join clean_customers using (id_client)
    group by all
)
select removed.num_ligne, removed.id_client, kept.id_client as id_client_retenu, removed.cle_email = '' as sans_email,
    coalesce(nb, 0) as nb_commandes, coalesce(ttc, 0)::decimal(28, 2) as total_ttc
from customer_accounts removed
join customer_accounts kept on kept.num_ligne = removed.retenue and kept.num_ligne <> removed.num_ligne
left join orphaned on orphaned.id_client = removed.id_client
