select file_name, reason, count(*) as n_lines, min(line_id) as first_line_id, n_lines / n_all as share_of_file
from (select *, count(*) over (partition by file_name) as n_all from till_lines)
where reason is not null
group by file_name, reason, n_all
