SELECT search_text, id AS user_id,
    (referred_by_id IS NOT NULL OR id IN (SELECT referred_by_id FROM app_users)
        OR id IN (SELECT user_id FROM campaign_registrations)) IS TRUE AS in_network
FROM app_users, (SELECT unnest(['vinki', 'ЗЕНТОР', '@UNI.example', 'x_', '100%', '9002654435761']) AS search_text)
WHERE contains(lower(first_name), lower(search_text)) OR contains(lower(last_name), lower(search_text))
    OR contains(lower(username), lower(search_text)) OR contains(lower(email), lower(search_text))
    OR telegram_id::VARCHAR = search_text
