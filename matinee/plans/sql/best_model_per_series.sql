with shared as (
    from scored_predictions
    qualify count(*) over (partition by cinema_id, series, issued_on, ts)
        = count(distinct model_name) over (partition by cinema_id, series)
),
errors as (
    select cinema_id, series, model_name, count(*) as n_points, avg(abs(forecast - actual)) as mae
    from shared
    group by all
),
winners as (
    select cinema_id, series, min(model_name) as winner
    from (from errors qualify mae <= min(mae) over (partition by cinema_id, series) + 1e-9)
    group by all
)
select errors.*, model_name = winner as is_best from errors join winners using (cinema_id, series)
