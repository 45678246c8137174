-- Manifest rows that repeat a content, and those whose file is not as registered.
select local_path, problem, source_name, actual_size_bytes
from (
    select local_path, source_name, octet_length(content) as actual_size_bytes,
           unnest([
               if(exists (
                   from manifest other
                   where other.source_name = m.source_name and other.sha256 = m.sha256
                     and other.local_path < m.local_path
               ), 'duplicate_content', null),
               case when content is null then 'missing'
                    when octet_length(content)::varchar <> size_bytes then 'size_mismatch'
                    when sha256(content) <> m.sha256 then 'hash_mismatch' end
           ]) as problem
    from manifest m
    left join stored_files using (local_path)
)
where problem is not null
