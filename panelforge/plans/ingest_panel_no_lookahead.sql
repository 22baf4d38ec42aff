-- needs: forward_fill
-- The raw panel without the backward fill.
SELECT * FROM forward_fill WHERE us_inflation_exp IS NOT NULL
