-- Each catalogue row with each check that it fails.
-- uses: snapshot_catalogue
select local_path, check_name, source_name, snapshot_id
from (
    select local_path, source_name, snapshot_id,
           count(*) over (partition by source_name, snapshot_id) > 1 as repeated_snapshot,
           count(*) over (partition by source_name, sha256) > 1 as repeated_content,
           not is_converted as not_converted,
           ifnull(rows_total - rows_kept <> rows_dropped, true) as counts_disagree
    from snapshot_catalogue
) unpivot (
    fails for check_name in (repeated_snapshot, repeated_content, not_converted, counts_disagree)
)
where fails
