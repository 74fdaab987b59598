select
    model_name, scored.ticket_type,
    (scored.ticket_date - issued_on)::int as lead_days,
    count(*) as n_points,
    avg(abs(forecast - actual)) as model_mae,
    avg(abs(naive.qty - actual)) as naive_mae,
    model_mae / nullif(naive_mae, 0) as error_ratio
from scored_predictions as scored
join daily_totals as naive
    on naive.cinema_id = scored.cinema_id
    and naive.ticket_type = scored.ticket_type
    and naive.ticket_date = issued_on - ((7 + isodow(issued_on) - isodow(ts)) % 7)::int
where scored.ticket_date > issued_on and naive.qty is not null
group by 1, 2, 3
