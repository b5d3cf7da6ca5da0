SELECT id_user,
       sum(card_pay)::BIGINT AS mm_card_pay_cnt,
       sum(card_reg)::BIGINT AS mm_card_reg_cnt,
       sum(pay_reg)::BIGINT AS mm_pay_reg_cnt,
       sum(card_pay + card_reg + pay_reg)::BIGINT AS mm_total_cnt,
       avg(card_pay) AS mm_card_pay_rate,
       avg(card_reg) AS mm_card_reg_rate,
       avg(pay_reg) AS mm_pay_reg_rate,
       avg(card_pay + card_reg + pay_reg) AS mm_total_rate,
       mm_total_cnt * count(*) FILTER (status = 'fail') AS fail_x_mm
FROM {{user_attempts}}
GROUP BY id_user
