-- The district of the enclosing row's address.
SELECT CASE WHEN contains(address, '구')
            THEN regexp_replace(regexp_extract(address, '[^ 구]*구'), '^[\pZ\t-\r\x1c-\x1f\x85]+', '')
            ELSE '기타' END
