SELECT * EXCLUDE (received_at, failed) FROM {{reply_items}} WHERE failed
