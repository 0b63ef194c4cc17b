select arrivee, id_commande, if(arrivee < derniere_arrivee, 'doublon', faute) as regle,
    case regle
        when 'date' then date_commande when 'quantite' then quantite when 'prix' then prix_unitaire
    end as valeur,
    derniere_arrivee
from typed_order_rows
where regle is not null
