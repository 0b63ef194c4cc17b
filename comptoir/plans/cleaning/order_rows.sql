-- Every raw order row, with '' for null.
select arrivee, coalesce(columns(* exclude (arrivee, emis_le)), ''), emis_le from src_orders
