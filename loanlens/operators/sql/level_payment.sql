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
)
select loan_id, product_type, principal_amount, cast(term_months as integer) as term_months, interest_rate, monthly_payment,
       case when ok then cast(round_even(cast(principal_amount as double) * 100 * (interest_rate / 12)
                 / (1 - pow(1 + interest_rate / 12, -cast(term_months as double))), 0) / 100 as decimal(12, 2)) end as computed_payment,
       not ok as rejected,
       case when ok then cast(round_even(cast(principal_amount as double) * 100 * (interest_rate / 12)
                 / (1 - pow(1 + interest_rate / 12, -cast(term_months as double))), 0) / 100 as decimal(12, 2)) = monthly_payment end as matches_landing
from (
    select *, coalesce(principal_amount > 0 and interest_rate > 0 and term_months > 0, false) as ok
    from loans_d where product_type in ('personal_loan', 'auto_loan', 'mortgage')
)
