with files as (
    select id_fichier, regexp_extract_all(
        regexp_replace(contenu, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n]|\r[^"\n])+'
    ) as records
    from order_files
),
records as (select id_fichier, unnest(records) as texte, generate_subscripts(records, 1) - 1 as rang from files),
split as (
    select id_fichier, rang, [
        if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
        for cell in regexp_extract_all(',' || texte, ',((?:"[^"]*")+|[^,]*)', 1)
    ] as cells
    from records
),
accepted as (
    select id_fichier from split
    where rang = 0 and cells = [
        'id_commande', 'id_client', 'id_produit', 'date_commande', 'quantite', 'prix_unitaire', 'statut',
        'ville_livraison', 'mode_paiement', 'id_livreur', 'date_livraison'
    ]
),
named as (
    select id_fichier, rang::int as rang, cells[1] as id_commande, cells[2] as id_client, cells[3] as id_produit,
        cells[4] as date_commande, cells[5] as quantite, cells[6] as prix_unitaire, cells[7] as statut,
        cells[8] as ville_livraison, cells[9] as mode_paiement, cells[10] as id_livreur, cells[11] as date_livraison
    from split join accepted using (id_fichier)
    where rang > 0 and len(cells) <= 11
)
select id_fichier, rang, coalesce(columns(* exclude (id_fichier, rang)), '') from named
