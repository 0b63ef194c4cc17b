with latest as (select * from typed_order_rows where arrivee = derniere_arrivee),
dated as (select * from latest where jour_commande is not null),
known_cities as (select saisie from city_spellings where portee = 'commandes' and ville <> 'Non renseignée'),
steps(etape, regle, removes, nb_avant, nb_touchees) as (
    select 1, 'doublons', true, count(*), count(*) filter (arrivee < derniere_arrivee) from typed_order_rows
    union all
    select 2, 'date_commande_invalide', false, count(*),
        count(*) filter (jour_commande is null and trim(date_commande, $white_space) <> '') from latest
    union all
    select 3, 'date_livraison_invalide', false, count(*),
        count(*) filter (jour_livraison is null and trim(date_livraison, $white_space) <> '') from latest
    union all
    select 4, 'sans_date', true, count(*), count(*) filter (jour_commande is null) from latest
    union all
    select 5, 'ville', false, count(*), count(*) filter (saisie is null)
    from dated left join known_cities on saisie = lower(trim(ville_livraison, $white_space))
    union all
    select 6, 'statut', false, count(*), count(*) filter (etat = 'inconnu') from dated
    union all
    select 7, 'quantite', true, count(*), count(*) filter (faute = 'quantite') from dated
    union all
    select 8, 'prix', true, count(*), count(*) filter (faute = 'prix') from dated where unites > 0
    union all
    select 9, 'livreur', false, count(*), count(*) filter (trim(id_livreur, $white_space) = '')
    from dated where faute is null
)
select etape, regle, nb_avant, nb_touchees, nb_avant - if(removes, nb_touchees, 0) as nb_apres,
    100 * nb_touchees / nullif(nb_avant, 0) as pct
from steps
