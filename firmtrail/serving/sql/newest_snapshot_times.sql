-- The newest times in the catalogue.
-- uses: snapshot_catalogue
select max(retrieved_at) as newest_retrieved_at,
       max(publisher_last_modified_at) as newest_publisher_modified_at,
       count(*) as n_snapshots
from snapshot_catalogue
