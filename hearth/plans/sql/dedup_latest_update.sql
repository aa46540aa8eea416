-- Survivors keeping the newest row per key (NULL time oldest, then highest id).
SELECT id, listing_key, updated_at FROM listing_docs
QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
