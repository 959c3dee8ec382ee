trim(regexp_replace(lower(review_text), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')
