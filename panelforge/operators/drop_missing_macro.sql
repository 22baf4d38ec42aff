-- needs: backward_fill
-- Filled rows with a non-NULL inflation expectation.
SELECT * FROM backward_fill WHERE us_inflation_exp IS NOT NULL
