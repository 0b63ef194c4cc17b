select num_ligne, coalesce(columns(* exclude (num_ligne)), '') from src_customers
