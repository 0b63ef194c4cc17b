select 'stopped' as moment, * from stored_row_counts
union all
select 'finished', table_name, if(loaded.nb_lignes = 0, earlier.nb_lignes, loaded.nb_lignes)
from stored_row_counts earlier join warehouse_full_load loaded using (table_name)
