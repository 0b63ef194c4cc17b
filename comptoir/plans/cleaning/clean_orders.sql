select o.* replace (coalesce(c.ville, 'Non renseignée') as ville_livraison)
from valid_orders o
left join city_spellings c on c.portee = 'commandes' and c.saisie = lower(trim(o.ville_livraison, $white_space))
