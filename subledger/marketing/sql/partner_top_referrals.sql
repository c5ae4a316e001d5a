SELECT campaign_id, partner_user_id, referral_id, sum(amount_kopeks)::BIGINT AS earned_kopeks,
    row_number() OVER (PARTITION BY campaign_id ORDER BY sum(amount_kopeks) DESC, referral_id)::INTEGER AS place
FROM referral_earnings e JOIN shop_catalog c ON c.kind = 'campaign' AND c.id = campaign_id AND partner_user_id = user_id
GROUP BY campaign_id, partner_user_id, referral_id
QUALIFY place <= 5
