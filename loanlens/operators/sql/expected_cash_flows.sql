with recursive
loans_d as (select distinct * from loans),
panel_d as (select distinct * from monthly_performance),
pay as (
    select p.*, l.origination_month, l.interest_rate, l.term_months, l.monthly_payment
    from panel_d p join loans_d l on p.loan_id = l.loan_id
    where p.product_type <> 'credit_card'
),
speed as (
    select product_type,
           sum(case when is_prepayment then greatest(actual_payment - scheduled_payment, 0) else 0 end) as prepaid,
           sum(case when loan_status = 'active' and not is_prepayment then beginning_balance else 0 end) as pool
    from pay group by product_type
),
last_pay as (select *, row_number() over (partition by loan_id order by period desc) as r from pay),
months as (
    select loan_id, product_type, report_month, 1 as k, greatest(1, term_months - period) as n, interest_rate / 12 as rate,
           cast(monthly_payment as double) as payment, cast(ending_balance as double) as opening, cast(1 as double) as still_open,
           case when pool <> 0 then least(1, cast(prepaid as double) / cast(pool as double)) else 0 end as smm
    from last_pay join speed using (product_type)
    where r = 1 and loan_status = 'active' and ending_balance > 0 and term_months is not null and monthly_payment is not null
    union all
    select loan_id, product_type, report_month, k + 1, n, rate, payment,
           opening - least(payment - opening * rate, opening), still_open * (1 - smm), smm
    from months where k < n
),
flows as (
    select *, opening * rate as interest,
           case when k = n then opening else least(payment - opening * rate, opening) end as principal
    from months
)
select product_type, cast(report_month + to_months(cast(k as integer)) as date) as cash_month,
       sum(still_open * interest) as expected_interest,
       sum(still_open * principal) as expected_principal,
       sum(still_open * (opening - principal) * smm) as expected_prepayment,
       sum(still_open * (opening - principal) * (1 - smm)) as closing_balance
from flows group by all
