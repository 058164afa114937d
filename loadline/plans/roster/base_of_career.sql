-- The base capacity of the enclosing row's career.
SELECT CASE WHEN career IN ('beginner', '초보자', '초보') THEN 10
            WHEN career IN ('expert', '숙련자', '숙련') THEN 30
            ELSE 20 END
