-- The whole history, with what the newest snapshot date did to each version.
-- uses: register_typed, company_history
select *,
       case (select max(snapshot_date) from register_typed)
           when valid_from then 'inserted'
           when valid_to then 'closed'
           else if(is_present and is_current, 'extended', 'untouched')
       end as merge_action
from company_history
