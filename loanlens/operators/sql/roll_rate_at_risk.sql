with loans_d as (select distinct * from loans),
panel_d as (select distinct * from monthly_performance),
pay as (
    select p.loan_id, p.period as months_on_book, p.report_month, p.product_type,
           l.borrower_id, l.score_band, l.origination_month, l.credit_limit, l.principal_amount,
           l.interest_rate, l.term_months, l.product_type as loan_product_type,
           p.beginning_balance, p.draw_amount, p.scheduled_payment, p.actual_payment,
           p.principal_paid, p.interest_paid, p.interest_charged, p.ending_balance,
           p.principal_writeoff, p.recovery_amount, p.utilization_rate,
           p.delinquency_bucket, p.loan_status, p.is_prepayment
    from panel_d p join loans_d l on p.loan_id = l.loan_id
),
obs as (
    select a.product_type, a.score_band, cast(a.report_month + interval 1 month as date) as observation_period,
           a.delinquency_bucket as from_bucket, b.delinquency_bucket as to_bucket, a.beginning_balance
    from pay a join pay b on a.loan_id = b.loan_id and b.months_on_book = a.months_on_book + 1
    where a.loan_status = 'active'
),
at_risk as (
    select product_type, score_band, observation_period, from_bucket,
           count(*) as at_risk_loan_count, sum(beginning_balance) as at_risk_balance
    from obs group by all
),
movers as (
    select product_type, score_band, observation_period, from_bucket, to_bucket,
           count(*) as n, sum(beginning_balance) as bal
    from obs group by all
),
cells as (
    select m.product_type, m.score_band, m.observation_period, m.from_bucket, m.to_bucket, m.n, m.bal from movers m
    union all
    select r.product_type, r.score_band, r.observation_period, r.from_bucket, r.from_bucket, 0, 0
    from at_risk r
    where not exists (
        select 1 from movers m where m.product_type is not distinct from r.product_type
          and m.score_band is not distinct from r.score_band and m.observation_period = r.observation_period
          and m.from_bucket = r.from_bucket and m.to_bucket = r.from_bucket)
),
observations as (
    select c.product_type, c.score_band, c.observation_period, c.from_bucket, c.to_bucket,
           1 as period_length_months, cast(c.n as integer) as transition_loan_count,
           cast(c.bal as decimal(18, 2)) as transition_balance,
           cast(r.at_risk_loan_count as integer) as at_risk_loan_count,
           cast(r.at_risk_balance as decimal(18, 2)) as at_risk_balance,
           r.at_risk_loan_count < 10 as is_low_count_cell
    from cells c join at_risk r on c.product_type is not distinct from r.product_type
        and c.score_band is not distinct from r.score_band and c.observation_period = r.observation_period
        and c.from_bucket = r.from_bucket
)
select product_type, score_band, observation_period, from_bucket, 1 as period_length_months,
       cast(at_risk_loan_count as integer) as at_risk_loan_count,
       cast(at_risk_balance as decimal(18, 2)) as at_risk_balance
from at_risk
