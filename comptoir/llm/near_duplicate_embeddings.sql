with recursive usable as materialized (
  select vec_id, label, embedding::double[] as vector
  from embeddings
  where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
    and len(list_filter(embedding, lambda x: x <> 0)) > 0
), linked as (
  select one.vec_id, other.vec_id as other_id
  from usable as one join usable as other on one.label = other.label and one.vec_id <> other.vec_id
  where list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached as (
  select vec_id, vec_id as reached_id from embeddings
  union
  select linked.vec_id, reached_id from linked join reached on linked.other_id = reached.vec_id
)
select vec_id, (select count(*) from linked where linked.vec_id = reached.vec_id) as n_links,
  min(reached_id) as component_id, vec_id = min(reached_id) as kept
from reached
group by vec_id
