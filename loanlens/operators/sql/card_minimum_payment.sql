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
select loan_id, cast(months_on_book as integer) as months_on_book, ending_balance as statement_balance,
       interest_charged as interest,
       cast(case when ending_balance <= 0 then 0
            else least(greatest(interest_charged + round_even(ending_balance * 0.01, 2), 30.00), ending_balance) end as decimal(12, 2)) as minimum_due,
       case when credit_limit > 0 then
            trunc(cast(ending_balance * 100 as bigint) * 1000000 / cast(credit_limit * 100 as bigint)) / 1e6 end as utilization,
       actual_payment >= cast(case when ending_balance <= 0 then 0
            else least(greatest(interest_charged + round_even(ending_balance * 0.01, 2), 30.00), ending_balance) end as decimal(12, 2)) as paid_minimum
from pay where product_type = 'credit_card'
