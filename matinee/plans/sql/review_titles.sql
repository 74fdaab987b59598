select review_id, band, badge, title from titled_reviews
