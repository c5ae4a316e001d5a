SELECT a.id AS activation_id, a.user_id, a.activated_at, count(*) AS in_window,
    list(b.activated_at ORDER BY b.activated_at DESC)[5] + INTERVAL 24 HOUR AS lapses_at
FROM promo_activations a JOIN promo_activations b ON b.user_id = a.user_id
    AND b.activated_at > a.activated_at - INTERVAL 24 HOUR AND b.activated_at <= a.activated_at
GROUP BY 1, 2, 3
HAVING count(*) >= 5
