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
cand as (
    select d.snapshot_date, p.*,
           row_number() over (partition by d.snapshot_date, p.loan_id order by p.months_on_book desc) as r
    from (values (date '2022-01-01'), (date '2022-04-01'), (date '2022-07-01'), (date '2022-10-01'), (date '2023-01-01'), (date '2023-04-01'), (date '2023-07-01'), (date '2023-10-01')) d(snapshot_date) join pay p on p.report_month <= d.snapshot_date
)
select snapshot_date, loan_id, product_type, score_band, cast(months_on_book as integer) as months_on_book,
       report_month, delinquency_bucket, loan_status, ending_balance as ending_balance_amount,
       credit_limit as credit_limit_amount
from cand where r = 1
