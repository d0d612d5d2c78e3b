with banded as (
    select distinct borrower_id, cast(credit_score as integer) as credit_score, score_band,
           case when credit_score between 300 and 600 then 'subprime'
                when credit_score between 601 and 660 then 'near_prime'
                when credit_score between 661 and 720 then 'prime'
                when credit_score between 721 and 780 then 'prime_plus'
                when credit_score between 781 and 850 then 'super_prime' end as expected_band
    from borrowers
)
select * from banded where expected_band is null or score_band is distinct from expected_band
