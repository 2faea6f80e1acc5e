SELECT
    if(json_type(r, '$.zpid') LIKE '%INT', try_cast(r ->> '$.zpid' AS BIGINT), NULL) AS zpid,
    if(json_type(r, '$.streetAddress') = 'VARCHAR', r ->> '$.streetAddress', NULL) AS streetaddress,
    if(json_type(r, '$.unit') = 'VARCHAR', r ->> '$.unit', NULL) AS unit,
    if(json_type(r, '$.city') = 'VARCHAR', r ->> '$.city', NULL) AS city,
    if(json_type(r, '$.state') = 'VARCHAR', r ->> '$.state', NULL) AS state,
    if(json_type(r, '$.zipcode') = 'VARCHAR', r ->> '$.zipcode', NULL) AS zipcode,
    if(json_type(r, '$.country') = 'VARCHAR', r ->> '$.country', NULL) AS country,
    if(json_type(r, '$.latitude') <> 'VARCHAR',
        try_cast(r ->> '$.latitude' AS DOUBLE), NULL) AS latitude,
    if(json_type(r, '$.longitude') <> 'VARCHAR',
        try_cast(r ->> '$.longitude' AS DOUBLE), NULL) AS longitude,
    if(json_type(r, '$.homeType') = 'VARCHAR', r ->> '$.homeType', NULL) AS hometype,
    if(json_type(r, '$.homeStatus') = 'VARCHAR', r ->> '$.homeStatus', NULL) AS homestatus,
    if(json_type(r, '$.homeStatusForHDP') = 'VARCHAR',
        r ->> '$.homeStatusForHDP', NULL) AS homestatusforhdp,
    if(json_type(r, '$.newConstructionType') = 'VARCHAR',
        r ->> '$.newConstructionType', NULL) AS newconstructiontype,
    if(json_type(r, '$.bedrooms') <> 'VARCHAR',
        try_cast(r ->> '$.bedrooms' AS DOUBLE), NULL) AS bedrooms,
    if(json_type(r, '$.bathrooms') <> 'VARCHAR',
        try_cast(r ->> '$.bathrooms' AS DOUBLE), NULL) AS bathrooms,
    if(json_type(r, '$.livingArea') <> 'VARCHAR',
        try_cast(r ->> '$.livingArea' AS DOUBLE), NULL) AS livingarea,
    if(json_type(r, '$.lotAreaValue') <> 'VARCHAR',
        try_cast(r ->> '$.lotAreaValue' AS DOUBLE), NULL) AS lotareavalue,
    if(json_type(r, '$.lotAreaUnit') = 'VARCHAR', r ->> '$.lotAreaUnit', NULL) AS lotareaunit,
    if(json_type(r, '$.price') <> 'VARCHAR', try_cast(r ->> '$.price' AS DOUBLE), NULL) AS price,
    if(json_type(r, '$.priceForHDP') <> 'VARCHAR',
        try_cast(r ->> '$.priceForHDP' AS DOUBLE), NULL) AS priceforhdp,
    if(json_type(r, '$.currency') = 'VARCHAR', r ->> '$.currency', NULL) AS currency,
    if(json_type(r, '$.priceChange') <> 'VARCHAR',
        try_cast(r ->> '$.priceChange' AS DOUBLE), NULL) AS pricechange,
    if(json_type(r, '$.datePriceChanged') LIKE '%INT',
        try_cast(r ->> '$.datePriceChanged' AS BIGINT), NULL) AS datepricechanged,
    if(json_type(r, '$.priceReduction') = 'VARCHAR',
        r ->> '$.priceReduction', NULL) AS pricereduction,
    if(json_type(r, '$.zestimate') <> 'VARCHAR',
        try_cast(r ->> '$.zestimate' AS DOUBLE), NULL) AS zestimate,
    if(json_type(r, '$.rentZestimate') <> 'VARCHAR',
        try_cast(r ->> '$.rentZestimate' AS DOUBLE), NULL) AS rentzestimate,
    if(json_type(r, '$.taxAssessedValue') <> 'VARCHAR',
        try_cast(r ->> '$.taxAssessedValue' AS DOUBLE), NULL) AS taxassessedvalue,
    if(json_type(r, '$.daysOnZillow') LIKE '%INT',
        try_cast(r ->> '$.daysOnZillow' AS BIGINT), NULL) AS daysonzillow,
    if(json_type(r, '$.timeOnZillow') LIKE '%INT',
        try_cast(r ->> '$.timeOnZillow' AS BIGINT), NULL) AS timeonzillow,
    if(json_type(r, '$.openHouse') = 'VARCHAR', r ->> '$.openHouse', NULL) AS openhouse,
    if(json_type(r, '$.open_house_info.open_house_showing') = 'ARRAY', [
        if(json_type(s) = 'OBJECT', struct_pack(
            open_house_start := if(json_type(s, '$.open_house_start') LIKE '%INT',
                try_cast(s ->> '$.open_house_start' AS BIGINT), NULL),
            open_house_end := if(json_type(s, '$.open_house_end') LIKE '%INT',
                try_cast(s ->> '$.open_house_end' AS BIGINT), NULL)
        ), NULL)
        FOR s IN json_extract(r, '$.open_house_info.open_house_showing[*]')
    ], NULL) AS open_house_info_open_house_showing,
    if(json_type(r, '$.isShowcaseListing') = 'BOOLEAN',
        try_cast(r ->> '$.isShowcaseListing' AS BOOLEAN), NULL) AS isshowcaselisting,
    if(json_type(r, '$.isUnmappable') = 'BOOLEAN',
        try_cast(r ->> '$.isUnmappable' AS BOOLEAN), NULL) AS isunmappable,
    if(json_type(r, '$.isFeatured') = 'BOOLEAN',
        try_cast(r ->> '$.isFeatured' AS BOOLEAN), NULL) AS isfeatured,
    if(json_type(r, '$.isPremierBuilder') = 'BOOLEAN',
        try_cast(r ->> '$.isPremierBuilder' AS BOOLEAN), NULL) AS ispremierbuilder,
    if(json_type(r, '$.isPreforeclosureAuction') = 'BOOLEAN',
        try_cast(r ->> '$.isPreforeclosureAuction' AS BOOLEAN), NULL) AS ispreforeclosureauction,
    if(json_type(r, '$.isNonOwnerOccupied') = 'BOOLEAN',
        try_cast(r ->> '$.isNonOwnerOccupied' AS BOOLEAN), NULL) AS isnonowneroccupied,
    if(json_type(r, '$.isZillowOwned') = 'BOOLEAN',
        try_cast(r ->> '$.isZillowOwned' AS BOOLEAN), NULL) AS iszillowowned,
    if(json_type(r, '$.shouldHighlight') = 'BOOLEAN',
        try_cast(r ->> '$.shouldHighlight' AS BOOLEAN), NULL) AS shouldhighlight,
    if(json_type(r, '$.isRentalWithBasePrice') = 'BOOLEAN',
        try_cast(r ->> '$.isRentalWithBasePrice' AS BOOLEAN), NULL) AS isrentalwithbaseprice,
    if(json_type(r, '$.listing_sub_type.is_FSBA') = 'BOOLEAN',
        try_cast(r ->> '$.listing_sub_type.is_FSBA' AS BOOLEAN), NULL) AS listing_sub_type_is_fsba,
    if(json_type(r, '$.listing_sub_type.is_openHouse') = 'BOOLEAN',
        try_cast(r ->> '$.listing_sub_type.is_openHouse' AS BOOLEAN), NULL)
        AS listing_sub_type_is_openhouse,
    if(json_type(r, '$.listing_sub_type.is_forAuction') = 'BOOLEAN',
        try_cast(r ->> '$.listing_sub_type.is_forAuction' AS BOOLEAN), NULL)
        AS listing_sub_type_is_forauction,
    if(json_type(r, '$.listing_sub_type.is_bankOwned') = 'BOOLEAN',
        try_cast(r ->> '$.listing_sub_type.is_bankOwned' AS BOOLEAN), NULL)
        AS listing_sub_type_is_bankowned,
    if(json_type(r, '$.listing_sub_type.is_newHome') = 'BOOLEAN',
        try_cast(r ->> '$.listing_sub_type.is_newHome' AS BOOLEAN), NULL)
        AS listing_sub_type_is_newhome,
    search_id, as_of_date, page_num, record_number
FROM {{sources/kept_records}}
