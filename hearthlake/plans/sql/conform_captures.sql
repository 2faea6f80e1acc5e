SELECT DISTINCT
    zpid,
    streetaddress AS street_address,
    unit,
    city,
    state,
    zipcode AS zip_code,
    country,
    latitude,
    longitude,
    hometype AS home_type,
    homestatus AS home_status,
    homestatusforhdp AS home_status_for_hdp,
    newconstructiontype AS new_construction_type,
    bedrooms,
    bathrooms,
    livingarea AS living_area,
    lotareavalue AS lot_area_value,
    price,
    priceforhdp AS price_for_hdp,
    currency,
    pricechange AS price_change,
    datepricechanged AS date_price_changed,
    pricereduction AS price_reduction,
    zestimate,
    rentzestimate,
    taxassessedvalue AS tax_assessed_value,
    daysonzillow AS days_on_zillow,
    timeonzillow AS time_on_zillow,
    openhouse AS open_house,
    isshowcaselisting AS is_show_case_listing,
    isunmappable AS is_unmappable,
    isfeatured AS is_featured,
    ispremierbuilder AS is_premier_builder,
    ispreforeclosureauction AS is_pre_foreclosure_auction,
    isnonowneroccupied AS is_non_owner_occupied,
    iszillowowned AS is_zillow_owned,
    shouldhighlight AS should_highlight,
    isrentalwithbaseprice AS is_rental_with_base_price,
    listing_sub_type_is_fsba,
    listing_sub_type_is_openhouse,
    listing_sub_type_is_forauction AS listing_sub_type_is_for_auction,
    listing_sub_type_is_bankowned,
    listing_sub_type_is_newhome,
    as_of_date,
    as_of_date - CAST(CASE WHEN daysonzillow BETWEEN 0 AND 3650 THEN daysonzillow END AS INT)
        AS listing_date
FROM raw_listings
