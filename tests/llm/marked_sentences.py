"""Handwritten sentences with PII annotated in braces. All of the PII is fictitious."""

ANNOTATED_SENTENCES = """\
You can reach me on {020 7946 0958} most afternoons.
If nobody answers, try {07700 900123} or {0161 496 0321}.
Give us a ring at {415-555-0132} and ask for {Maria Lopez}.
My number changed last week, it is {555 0199} now.
Text {2025550143}, {2025550188} or {2025550190} when you land.
Vous pouvez me joindre au {01 99 00 12 34} après midi.
Sie erreichen uns unter {030 23125678}.
Llámame al {612 345 678} cuando llegues.
Yesterday {Sarah Whitfield} handed in the keys.
The claim was filed by {Mohammed Rahman} and witnessed by {Claire O'Neill}.
Please forward this to Dr. {Okafor} before noon.
We met Mrs {Adeyemi-Clarke} at the clinic.
Best regards, {Tamsin Vale}
The patient, {Ingrid Solberg}, reported no pain.
{Zephyr Quillon} left early.
{John F. Marlowe} was born in Leeds on {3 April 1971}.
DOB {11/02/1988}, blood group unknown.
Her birthday is {June 9, 1994}, so send a card.
Er wurde am {04.07.1965} geboren.
They have moved to {48 Hawthorn Crescent} since then.
Leave the parcel at {221B Alder Street}, second floor.
Elle habite au {17 rue des Lilas} depuis mai.
Die Wohnung liegt in der {Lindenstraße 12}.
The form lists {078-05-1120} under tax details.
His passport number is {K12345678}, expiring soon.
National insurance: {QQ 12 34 56 C}
Wire the rent to {GB82 WEST 1234 5698 7654 32} by Friday.
The salary goes into account {31926819} each month.
Drop a line to {kim.reyes at example dot com} if stuck.
The session came from {2001:db8:85a3::8a2e:370:7334} overnight.
Customer Service Center
The Golden Gate Bridge opened on 27 May 1937.
George Mason University and the World Health Organization agreed.
Read our Privacy Policy and Cookie Settings before you go on.
Dear Valued Customer, your parcel is on its way.
Contact Technical Support for help with Windows Server.
We flew from Buenos Aires to San Francisco in March.
Machine Learning Basics is the title of the course.
The name of the game is Grand Prix.
Invoice 2024-0001873 is due on 15.01.2025.
Your tracking number is 9400 1000 0000 0000.
The town had 1 250 000 visitors between 1990-2005.
Error code 80070005 appears after the update.
Call volume rose to 1 400 000 items a year.
The ISBN is 978-3-16-148410-0.
Kick-off is at 19:45:00 on 2023-10-14.
Part 555-0142 fits the older model.
The distance is about 384400000 metres.
Chapter 12 Advanced Topics starts on page 300.
Have a look at example.com for more.
""".splitlines()
