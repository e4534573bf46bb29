SELECT * FROM fixes WHERE plan_no = 'PL00000000'
