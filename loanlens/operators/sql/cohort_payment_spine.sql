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
spine as (
    select loan_id, cast(months_on_book as integer) as months_on_book, report_month,
           cast(date_trunc('quarter', origination_month) as date) as origination_cohort_quarter,
           product_type, score_band,
           coalesce(product_type in ('personal_loan', 'auto_loan', 'mortgage'), false) as is_amortizing,
           loan_status, is_prepayment,
           beginning_balance as beginning_balance_amount, scheduled_payment as scheduled_payment_amount,
           actual_payment as actual_payment_amount,
           cast(case when is_prepayment then greatest(actual_payment - scheduled_payment, 0) else 0 end as decimal(12, 2)) as unscheduled_principal
    from pay
),
speed as (
    select origination_cohort_quarter, product_type, months_on_book,
           cast(sum(case when loan_status = 'active' and not is_prepayment then beginning_balance_amount else 0 end) as decimal(18, 2)) as performing_pool_balance,
           cast(sum(unscheduled_principal) as decimal(18, 2)) as prepaid_balance,
           cast(count(distinct case when loan_status = 'active' and not is_prepayment then loan_id end) as bigint) as eligible_loan_count,
           cast(count(distinct case when is_prepayment then loan_id end) as bigint) as prepaying_loan_count
    from spine where is_amortizing group by all
),
rates as (
    select *, case when performing_pool_balance <> 0 then cast(prepaid_balance as double) / cast(performing_pool_balance as double) end as smm
    from speed
),
prepayment as (
    select origination_cohort_quarter, product_type, months_on_book, performing_pool_balance, prepaid_balance,
           eligible_loan_count, prepaying_loan_count,
           case when abs(floor(smm * 1e6 + 0.5)) < 1e10 then cast(floor(smm * 1e6 + 0.5) / 1e6 as decimal(10, 6)) end as smm_rate,
           case when abs(floor((1 - pow(1 - smm, 12)) * 1e6 + 0.5)) < 1e10
                then cast(floor((1 - pow(1 - smm, 12)) * 1e6 + 0.5) / 1e6 as decimal(10, 6)) end as cpr_rate
    from rates
)
select * from spine
